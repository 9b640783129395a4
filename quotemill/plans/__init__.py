"""Jobs that write to a warehouse: loads, table builds, training and the scheduled runs that orchestrate them."""
