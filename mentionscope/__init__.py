"""mentionscope: Spark jobs that find where an organisation and its software
packages are named in social posts, blog archives and newsletters, and report
only the rows a review ledger has not seen yet."""

__version__ = "0.1.0"
