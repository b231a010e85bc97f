"""Reports, ledgers and analyses: each takes `Inputs` and returns a DataFrame."""
