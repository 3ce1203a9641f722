"""The silver layer: standardised records, deduplicated by business key."""
