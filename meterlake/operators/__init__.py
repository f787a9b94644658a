"""DataFrame-to-DataFrame transformations.

A parameter named ``raw`` expects unprocessed source trips; one named ``trips`` expects cleaned and
enriched trips, unless the docstring says otherwise.
"""
