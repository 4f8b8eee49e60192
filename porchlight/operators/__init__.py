"""DataFrame-to-DataFrame transformations that are independent of table locations and send nothing externally.

Most are lazy. Those that reuse an intermediate result materialize it once in shared scratch storage.
"""
