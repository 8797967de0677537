"""DataFrame-in, DataFrame-out analyses of lock events and their allocation graph."""
