"""fraudscope: rare-event (card fraud) modelling and evaluation as Spark jobs.

Column functions live in ``functions``, DataFrame operators and ML stages in
``operators``, readers and writers in ``sources``, whole jobs in ``plans`` and
streaming jobs in ``streaming``.
"""

__all__ = ["spec"]
