"""Jobs that take their inputs and output locations as arguments, write their outputs and report the results."""
