"""Data quality audits of the CRM sources and of the data that the cycle model infers or excludes."""
