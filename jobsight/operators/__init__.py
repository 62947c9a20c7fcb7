"""DataFrame -> DataFrame steps, composed with DataFrame.transform."""
