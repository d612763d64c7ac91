"""Jobs and reports over a folder of input tables.

Every public function here takes (spark, folder): the session and the folder
holding the input tables as <name>.parquet, and returns a DataFrame.  Jobs
that publish tables write them below the session's checkpoint folder.
"""
