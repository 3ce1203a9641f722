"""The bronze layer: raw source data stored unchanged, with lineage metadata."""
