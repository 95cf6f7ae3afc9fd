from sessionveil.cli import main

main()
