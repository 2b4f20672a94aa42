"""Sources: the invoice drop folder, the product poller, landed seller
messages and record logs.  Each has a batch form and, where the data keeps
arriving, a streaming form with a checkpoint."""
