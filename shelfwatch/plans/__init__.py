"""Multi-step jobs that read and write data and maintain state. Each is safe to rerun if interrupted at any point."""
