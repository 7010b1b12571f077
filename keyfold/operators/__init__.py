"""DataFrame -> DataFrame operators of a keyed load: joins, merges, change
classification, data-quality and profile reports."""
