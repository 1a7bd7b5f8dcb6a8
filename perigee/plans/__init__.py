"""Jobs that build and maintain the data lake: stages, pipeline runs, repairs and maintenance."""
