"""Reports on customer balances and repayment status."""
