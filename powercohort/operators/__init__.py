"""``DataFrame -> DataFrame`` operators of the experiment-planning pipeline."""
