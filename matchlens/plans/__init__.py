"""Jobs: read the delivered tables from a data folder and run an operator chain."""
