"""DataFrame -> DataFrame steps: cleaning, fault injection, dimensional loading, checks."""
