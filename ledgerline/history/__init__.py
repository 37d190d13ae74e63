"""SCD Type 2 purchase history: states, daily merge, rebuild and repair."""
