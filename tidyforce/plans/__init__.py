"""Business logic for layoff and staff data, implemented as DataFrame transformations."""
