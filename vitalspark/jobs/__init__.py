"""Job entry points. Each job reads a study's inputs from ``data_dir`` and returns its result as a DataFrame.

Jobs that also write files take an ``output_dir``, whose layout is described in ``vitalspark.sources.results``.
If it is omitted, they write to a new directory in the shared scratch space.
"""
