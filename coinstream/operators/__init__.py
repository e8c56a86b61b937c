"""DataFrame-to-DataFrame operators. They do no I/O and never read the clock."""
