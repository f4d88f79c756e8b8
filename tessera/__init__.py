"""tessera: term weighting, linear models and image scoring as Spark jobs.

The package is a set of DataFrame-in, DataFrame-out functions:

- ``tessera.sources``: readers and writers for corpora, stored term lines,
  weight tables and saved models.
- ``tessera.functions``: column expressions shared by the operators
  (tokenizing, float32 rounding, dot products, softmax, tensors).
- ``tessera.operators``: the operators themselves (term counts, TF-IDF,
  model scoring and fitting, image preparation, feature maps, networks).
- ``tessera.plans``: multi-stage jobs and the named queries over a folder
  of tables.
- ``tessera.streaming``: the same work over data that keeps arriving.
"""

__version__ = "0.1.0"
