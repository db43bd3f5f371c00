"""Models for late arrival, travel time, plant volume, churn and payment behaviour."""
