"""Analytics built on the operators: signals, market statistics, estimates, similarity and models."""
