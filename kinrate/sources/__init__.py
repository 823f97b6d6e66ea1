"""Inputs and outputs: Parquet tables, raw text lines with quarantine, and text folders."""
