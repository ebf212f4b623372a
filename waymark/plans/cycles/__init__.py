"""Reconstruction of product sales cycles from CRM records that have no join key between stages."""
