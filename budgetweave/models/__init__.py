"""ML models. Features are built in Spark; only bounded-size models are collected to the driver."""
