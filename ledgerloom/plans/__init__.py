"""The end-to-end lakehouse pipeline and its run history."""
