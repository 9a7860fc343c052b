"""DataFrame-in, DataFrame-out operators of the mailbox engine."""
