from recordsync.cli import main

main()
