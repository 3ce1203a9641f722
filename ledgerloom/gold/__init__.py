"""The gold layer: five business marts and their audits."""
