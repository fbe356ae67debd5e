"""Maintenance of the manually entered control list and the condominium names it must match."""
