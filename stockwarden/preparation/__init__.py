"""Build clean inventory rows, master data and purchase orders from point-of-sale (POS) exports."""
