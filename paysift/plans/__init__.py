"""Named jobs over a table directory.

Each job takes a session and the directory holding the tables (see
:mod:`paysift.sources.tables`) and returns a DataFrame.  Jobs that write
(corpus cleaning, staging, publication, model training) put their output under
the session's shared working folder and return what they read back or a
status table.
"""
