"""Batch jobs: one DataFrame function per question plus entry points that read and write."""
