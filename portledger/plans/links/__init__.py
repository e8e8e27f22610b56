"""Link extraction and link health checks for saved web pages."""
