"""DataFrame -> DataFrame operators of the layered pipeline and its reports."""
