"""Individual pipeline steps, run on a dataset to inspect the output of each."""
