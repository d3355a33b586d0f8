"""Jobs that build, merge into and report on the customer history table."""
