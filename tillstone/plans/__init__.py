"""Batch jobs and analyses, one package per domain."""
