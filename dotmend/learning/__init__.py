"""Signature mining, file-type classification, header clustering and batch duration prediction."""
