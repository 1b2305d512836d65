"""Reports on individual debts, debt cohorts and product categories."""
