"""Multi-step batch jobs that publish their results to a ``Store``.

Each job publishes in a single commit, so it can be interrupted at any point and safely rerun.
"""
