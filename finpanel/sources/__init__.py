"""Input readers with declared schemas, taxonomy text, JDBC extract and the panel store."""
