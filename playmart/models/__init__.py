"""Models trained on the listening log with Spark ML: churn, upgrades, recommendations, segments."""
