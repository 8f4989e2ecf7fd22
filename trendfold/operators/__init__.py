"""DataFrame operators over the long ``(asset, date, ret)`` panel."""
