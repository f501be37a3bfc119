"""Parquet tables on a shared file system, with crash-safe writes so that interrupted jobs can be restarted."""
