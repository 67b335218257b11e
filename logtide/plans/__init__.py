"""Whole jobs over the topic dumps.  Each public job takes ``(spark, base_dir)``
(the folder holding the tables) and returns its result DataFrame; the
``*_of`` forms take DataFrames so they compose and test on small inputs."""
