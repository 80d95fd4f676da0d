"""tessera: batch and streaming analytics jobs on Spark DataFrames.

Four families of data work, each built from small DataFrame -> DataFrame
operators over native Spark expressions:

* keywords  - clean catalogue titles and rank the most frequent words per genre;
* neighbours - classify unlabelled specimens by an exact k-nearest-neighbour vote
  on min-max scaled measurements;
* matrix    - sums of squares per column and the Frobenius norm of matrices
  stored as text lines;
* graph     - parse crawled edge lists, reverse every link, adjacency lists and
  in-link statistics.

``tessera.operators`` holds the operators, ``tessera.functions`` the Column
expressions they are made of, ``tessera.sources`` readers and writers,
``tessera.plans`` the named reports and end-to-end jobs over the tables, and
``tessera.streaming`` the incremental versions of the jobs.
"""

__version__ = "0.1.0"
