"""Jobs that ingest session exports, publish messages and maintain Bronze."""
