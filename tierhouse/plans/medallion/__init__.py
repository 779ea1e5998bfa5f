"""Medallion pipeline that loads raw customers and franchises through bronze, silver and gold."""
