"""partcatalog: Spark jobs that turn folders of spreadsheet price lists into a
traceable parts catalog and answer ranked part-number and assembly-number
lookups for whole tables of requests at once."""

__version__ = "0.1.0"
