"""Reports, metrics, audits and trends as DataFrame plans over the source tables."""
