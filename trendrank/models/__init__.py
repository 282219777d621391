"""Models trained on user actions. Training runs in Spark, and only the model parameters are collected to the driver."""
