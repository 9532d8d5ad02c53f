"""Matrix factorization: predict a rating as the dot product of user and movie factor vectors.

The loss per rating is its squared error plus L1 (sum of absolute values) and L2 (sum of squares)
penalties on each of the two vectors. There are no bias terms.

``model`` fits and applies a single model, and ``tuning`` compares many. Both use ``training``, the
Spark job, whose tasks run the numerical routines in ``blocks``.
"""
