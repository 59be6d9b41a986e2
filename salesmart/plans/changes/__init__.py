"""Jobs that apply and audit changes to orders."""
