"""Anti-money-laundering analysis: customer networks and alert scoring."""
