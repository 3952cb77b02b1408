"""Batch jobs. Invalid input is quarantined without failing the job; read and write errors raise."""
