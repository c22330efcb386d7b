"""DataFrame-to-DataFrame building blocks of the training and evaluation jobs."""
