"""Operators: DataFrame in, DataFrame out, for valuation, the security master, portfolio
analytics, liquidity, returns, research feeds, change detection, load checks and reports."""
