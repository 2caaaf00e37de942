from tollscope.cli import main

main()
