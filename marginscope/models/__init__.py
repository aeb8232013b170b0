"""Models trained on invoice lines: expected costs, return risk and customer peer groups."""
