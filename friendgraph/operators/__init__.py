"""DataFrame -> DataFrame operators over the parsed friend graph and profiles.

* ``adjacency`` - edges, merged lists, degrees, friend pairs and their links.
* ``mutual`` - mutual friends by degree-oriented intersection.
* ``triangles`` - triangles and clustering of the two-way graph.
* ``profiles`` - latest profiles, ages, and attaching them to friends.
* ``requests`` - answering pair requests.
* ``ranking`` - top rows with ties.
* ``quality`` - input-quality reports.
* ``render`` - the ``key<TAB>value`` text layouts.
* ``approx`` - sketches and sampled estimates.
* ``skew`` - heavy-key split joins.
"""
