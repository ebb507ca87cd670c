"""Multi-step jobs that write tables. Each can be interrupted at any point and safely rerun.

Jobs write under ``output_dir``, which defaults to a new subdirectory of the shared directory.
"""
