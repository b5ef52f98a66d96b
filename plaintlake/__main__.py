from plaintlake.cli import main

main()
